"""Batch jobs, named queries over a folder of landed tables, and DuckDB SQL used to test them."""
