"""Building blocks shared by the jobs: batch isolation, exchange names, route legs, top-k, gates."""
