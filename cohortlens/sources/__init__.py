"""Reading exports and stored artifacts, and where jobs may write."""
