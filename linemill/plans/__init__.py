"""End-to-end jobs that read input paths and write output directories."""
