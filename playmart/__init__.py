"""A Spark data warehouse for a music streaming service that builds a star schema and reports from JSON logs."""
