"""The period-close pipeline, which orchestrates the other jobs."""
