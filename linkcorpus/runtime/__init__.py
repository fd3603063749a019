"""What the jobs share for running on a cluster: scratch tables, size checks and hot keys."""
