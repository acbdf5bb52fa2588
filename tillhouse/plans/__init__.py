"""Relation definitions and the build process that publishes and tests them."""
