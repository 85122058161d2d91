"""Helpers for checking query results: run DuckDB SQL and compare row multisets."""
