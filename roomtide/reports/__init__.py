"""Read-only reports on pages, hotels, rooms and demand."""
