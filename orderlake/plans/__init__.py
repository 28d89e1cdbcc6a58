"""The bronze, silver and gold models and the jobs that build them."""
