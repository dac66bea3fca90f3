"""Batch jobs that run plans on their inputs and write the results to an output folder."""
