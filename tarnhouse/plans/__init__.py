"""Restartable pipelines that process a feed through multiple lakehouse layers."""
