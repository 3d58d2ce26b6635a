"""Query entry points over a folder of input tables, and the pipeline jobs."""
