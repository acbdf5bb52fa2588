"""Declarative metrics that can be queried by any dimension, time grain and related table."""
