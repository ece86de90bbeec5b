"""End-to-end jobs, from input paths to published outputs."""
