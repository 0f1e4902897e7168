"""Building blocks that know nothing about rosters: balanced joins and scans, and scratch space."""
