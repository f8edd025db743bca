"""Default job parameters. Each can be overridden through job arguments."""

# The five regions of the main network.
REGIONS = ("NSW1", "QLD1", "VIC1", "SA1", "TAS1")

# Time range for the price and demand extraction.
PERIOD_START = "2025/01/01 00:00:00"
PERIOD_END = "2025/01/07 00:00:00"

# Default energy request parameters.
ENERGY_INTERVAL = "1h"
ENERGY_START = "2024-01-01T00:00:00"
ENERGY_END = "2024-01-02T00:00:00"
ENERGY_GROUPING = "network_region"

# Models are trained on readings up to and including this timestamp, and evaluated on later ones.
TRAINING_CUTOFF = "2025-01-01T00:00:00"

# Prices per MWh above this threshold count as spikes.
SPIKE_PRICE = 300.0

# Default CLI directories, relative to the working directory.
DATA_DIR = "data/tables"
LANDING_DIR = "data/landing"
OUTPUT_DIR = "data/output"
