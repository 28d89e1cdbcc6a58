"""Data quality gates and audits of records the pipeline dropped, lost or duplicated."""
