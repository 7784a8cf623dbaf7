"""Graph analysis, pattern mining and predictive models built on the silver layer."""
