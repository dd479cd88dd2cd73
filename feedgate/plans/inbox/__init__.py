"""File ingestion: from a partner's upload folder through validation and staging to curated tables.

A data file `NAME` has two sidecar files in the same upload: `NAME.sha256` holds its checksum,
and `NAME.complete` signals that the partner has finished writing.
"""
