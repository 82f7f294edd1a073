"""Build, maintain and query a star-schema data mart of retail orders."""
