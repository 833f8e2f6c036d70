"""Named jobs.  Each public function takes ``(spark, folder)``, reads the
extract tables of that folder and returns one result DataFrame."""
