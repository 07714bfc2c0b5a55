"""Report definitions, expressed as DataFrame plans over the five source tables."""
