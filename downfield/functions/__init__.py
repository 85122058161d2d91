"""Column expressions: exact rounding, wallclock parsing, slice keys and paths, payload decoding."""
