"""Writers that replace a target table and read it back."""
