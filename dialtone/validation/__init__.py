"""Raw record validation: record-level rules, duplicate detection and rejection analysis."""
