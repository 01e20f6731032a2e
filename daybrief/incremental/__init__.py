"""Tables that are updated incrementally with each load instead of rebuilt from full history."""
