"""Data mining and predictive models built on the listening history."""
