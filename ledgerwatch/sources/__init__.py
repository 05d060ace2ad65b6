"""Sources and sinks: the raw export zone, input tables and versioned outputs."""
