"""Reading feeds and delivered files; writing tables."""
