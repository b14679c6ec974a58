"""Models trained with Spark ML on footprints, field measurements and review verdicts."""
