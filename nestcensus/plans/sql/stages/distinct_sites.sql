SELECT DISTINCT popid FROM broods
