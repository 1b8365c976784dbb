"""Pipelines that build and maintain the models, in one pass or as an incremental warehouse."""
