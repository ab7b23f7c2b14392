"""Layer transforms, views, reports and data-quality plans (pure DataFrame functions)."""
