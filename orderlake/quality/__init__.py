"""Data quality checks that gate the build, and audits for issues those checks cannot detect."""
