-- uses: client_payloads
SELECT client_id, payload FROM client_payloads WHERE action = 'create'
