"""Job market reports. Unless noted otherwise, each takes current offers (one row per offer) as input."""
