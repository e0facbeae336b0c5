"""DataFrame-to-DataFrame transforms that the jobs compose."""
