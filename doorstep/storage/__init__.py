"""Storage for job output: catalog tables and scratch space in the shared directory."""
