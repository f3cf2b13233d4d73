"""End-to-end jobs that read input files, run data checks, and write their outputs."""
