"""Match current offers to each other and to seekers, with exact results and no all-pairs comparison."""
