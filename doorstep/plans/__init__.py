"""Batch jobs that maintain the warehouse: bronze, silver, gold and the monthly models."""
