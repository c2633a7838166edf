"""End-to-end jobs: each reads stored tables from a data folder and returns
(and where useful writes) its result table."""
