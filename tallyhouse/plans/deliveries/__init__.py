"""A/B test of courier routing. Orders are not deduplicated, and strings are matched exactly."""
