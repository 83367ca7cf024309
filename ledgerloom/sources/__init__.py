"""Sources and sinks: typed Bronze reads and loads, the rate seed, and the versioned
table store the warehouse publishes into."""
