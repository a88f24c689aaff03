"""End-to-end jobs: the whole write feed and its workflows, and one runnable function
per job taking (spark, source folder)."""
