"""Named jobs: each takes (spark, base_dir, **parameters), reads the input tables under
base_dir and returns a lazy DataFrame, or runs a writing job and returns its counts."""
