"""Spark jobs for college-football play-by-play data: conversion, rollup, reports, ingest bookkeeping,
quality checks and stream jobs. See the README for the layout and how to run it."""
