"""Storage for job checkpoints and results, with safe overwrites."""
