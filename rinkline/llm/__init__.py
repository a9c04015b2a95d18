"""Text corpus preprocessing for language-model training. The rest of the library doesn't depend on this package."""
