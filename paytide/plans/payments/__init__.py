"""Raw payments."""
