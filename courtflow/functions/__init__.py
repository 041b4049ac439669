"""Column expressions shared by the jobs (hashing, text, pricing, binning)."""
