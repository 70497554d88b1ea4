"""Read-only data-quality audits of the inputs and the star schema."""
