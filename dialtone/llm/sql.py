"""DuckDB reference queries, used by the tests to verify results that can be expressed in SQL."""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
           if(revisits, 'revisit', 'response') AS record_type,
           if(revisits, last_id, NULL) AS refers_to
    FROM (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
               max(page_id) OVER (PARTITION BY payload) AS last_id,
               payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id AS revisits
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
"""
