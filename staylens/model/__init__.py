"""The length-of-stay regression network: fitting, validation and scoring."""
