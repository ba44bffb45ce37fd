SELECT * FROM jobs WHERE contains(agency, 'HOUSING')
