"""Table-level operations of the ad-log jobs, each a DataFrame transform."""
