"""File operations that Spark's readers and writers lack: listing, inspecting and renaming."""
