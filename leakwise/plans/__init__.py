"""Named jobs: each public function takes (spark, data_dir) and returns a
lazy DataFrame built from the tables in ``data_dir``."""
