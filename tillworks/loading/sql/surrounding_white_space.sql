'^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$'
