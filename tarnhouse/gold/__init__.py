"""The gold layer: dimensional models and business metrics."""
