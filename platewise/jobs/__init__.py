"""Batch jobs that read tables from an input directory and publish results to an output directory."""
