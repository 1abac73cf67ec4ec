"""Audience and engagement analytics for an app with a news feed and a messenger."""
