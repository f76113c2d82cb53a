"""Column expressions for UTC time, exact decimals, strict JSON parsing, geometry and weather."""
