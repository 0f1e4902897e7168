"""Jobs that combine sources and operators, update stored data and return a run summary."""
