"""Column expressions used by every job: id cleaning, validity, QC and condition rules."""
