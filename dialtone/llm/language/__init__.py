"""Language identification: ``network`` is the byte convolutional network, ``identify`` the jobs."""
