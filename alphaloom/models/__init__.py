"""Models fitted to the return panel: return forecasters and risk models."""
