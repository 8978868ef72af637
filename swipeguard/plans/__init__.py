"""Batch views over table folders, the SQL statements that check them, and the table-changing jobs."""
