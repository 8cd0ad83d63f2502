"""Frame-level building blocks shared by the datasets and reports."""
